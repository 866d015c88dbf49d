"""Preprocessing stages that are fitted on training data and applied to any DataFrame as a projection."""
