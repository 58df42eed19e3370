"""Where data comes from and goes to: raw files, bronze/silver/gold tables."""
