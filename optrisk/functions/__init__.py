"""Column functions: text cleaning, the normal distribution and Black-Scholes terms."""
