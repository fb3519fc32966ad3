"""Statistical models for team ratings, win probabilities, playing styles and forecasts."""
