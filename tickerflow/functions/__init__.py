"""functions of tickerflow."""
