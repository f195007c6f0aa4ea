"""Sessions, made-up tables, comparisons and simulated stops that the tests share."""
