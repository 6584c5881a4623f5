"""Column expressions shared by the operators: text, dates, keys, itineraries."""
