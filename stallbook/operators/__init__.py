"""Reusable DataFrame operators for building jobs. All keep tasks balanced when keys are skewed."""
