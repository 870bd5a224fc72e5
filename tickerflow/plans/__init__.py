"""plans of tickerflow."""
