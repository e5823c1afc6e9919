"""DataFrame operators that take key, time and measure columns as arguments."""
