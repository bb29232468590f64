"""Data-parallel training and scoring of the LSTM and word-vector models."""
