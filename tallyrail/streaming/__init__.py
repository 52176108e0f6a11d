"""Structured Streaming jobs: the payment and sales flows, their service and their live views."""
