"""Profile, clean, reconcile and analyse the raw tables of an online marketplace on Spark."""

__version__ = "0.1.0"
