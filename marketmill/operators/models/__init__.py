"""Machine learning models for customer clustering, churn prediction and revenue forecasting."""
