"""Column expressions: JSON fields, dates, money and validation rules."""
