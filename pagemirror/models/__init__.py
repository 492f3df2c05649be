"""Imputation models for the base table. No top-k cutoff applies to words, labels or categories."""
