"""Column expressions: parsing, trip arithmetic and rendering."""
