"""Models trained on order data: return risk, lapse risk, clustering, forecasting and pricing."""
