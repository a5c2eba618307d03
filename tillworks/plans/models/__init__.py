"""Models trained on order history: customer segments, recommendations and demand forecasts."""
