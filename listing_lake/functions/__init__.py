"""Column expressions for parsing scraped values: JSON text, prices, dates and names."""
