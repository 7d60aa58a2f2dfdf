"""Customer segmentation, churn prediction and revenue forecasting based on purchase history."""
