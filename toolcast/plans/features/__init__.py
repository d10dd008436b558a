"""Training tables for predicting whether and when a customer will buy another device."""
