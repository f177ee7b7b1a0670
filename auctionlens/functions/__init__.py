"""Column expressions: text cleaning, numbers, dates, years and page markup."""
