"""Analytics on the competitor comparison, played screenings and the competitor graph."""
