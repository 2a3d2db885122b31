"""Statistical models for uncertainty estimation, smoothing, clustering and prediction."""
