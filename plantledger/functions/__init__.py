"""Column functions: parsing, classification and display formatting."""
