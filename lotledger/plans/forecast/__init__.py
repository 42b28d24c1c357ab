"""Random forest price forecasting from lagged prices, with model evaluation."""
