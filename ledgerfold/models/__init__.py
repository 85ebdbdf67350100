"""Segmentation, forecasting and scoring models fitted on ledger and quote data."""
