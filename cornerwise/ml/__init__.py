"""Fitted preprocessing stages and winner prediction models, built on MLlib."""
