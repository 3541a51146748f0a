"""Turn model outputs into published forecasts and evaluate their accuracy."""
