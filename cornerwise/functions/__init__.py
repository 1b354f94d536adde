"""Column expressions for text cleaning, null handling and casting page fields."""
