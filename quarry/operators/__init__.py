"""DataFrame -> DataFrame operators, independent of any one table's schema."""
