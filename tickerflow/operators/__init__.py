"""operators of tickerflow."""
