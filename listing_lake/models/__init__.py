"""Statistical models of prices, property types and markets."""
