"""sources of tickerflow."""
