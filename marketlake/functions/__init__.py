"""Column expressions for strings, timestamps, money, coordinates, CSV text and object keys."""
