"""Runnable jobs: each takes a session and a warehouse root (plus parameters)."""
