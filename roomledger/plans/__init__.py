"""Runnable jobs that compose the operators over one data folder."""
