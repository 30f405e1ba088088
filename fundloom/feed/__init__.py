"""Fetch NAV histories from a remote price service, parse the replies, and store the prices."""
