"""DataFrame -> DataFrame operators: parsing, windows, rankings, visitors,
totals, text counts, lateness and topic payloads."""
