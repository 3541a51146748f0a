"""Model inputs: calendar, price and weather features, and the matrices that combine them."""
