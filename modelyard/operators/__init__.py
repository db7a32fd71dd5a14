"""DataFrame -> DataFrame operators. They are lazy; only gates and fits run actions."""
