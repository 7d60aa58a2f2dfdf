"""Reconcile orders with payments, repair them, and estimate their sales tax."""
