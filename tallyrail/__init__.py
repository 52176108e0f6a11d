"""Batch and streaming processing of payment and sales events on Apache Spark."""

from tallyrail.flows import FLOWS, PAYMENTS, SALES, Flow, PaymentFlow, SalesFlow

__all__ = ["FLOWS", "PAYMENTS", "SALES", "Flow", "PaymentFlow", "SalesFlow"]
