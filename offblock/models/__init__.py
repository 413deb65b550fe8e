"""Models that predict, forecast and explain delays."""
