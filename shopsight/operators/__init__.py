"""DataFrame -> DataFrame operators over sales lines."""
