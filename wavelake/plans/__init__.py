"""End-to-end jobs: harmonize, reshape, impute, describe and publish."""
