"""Models trained on the ledger: refund risk, forecasting, merchant segmentation and anomaly detection."""
