"""Loyalty programme and personalised marketing analytics, the use cases behind the customer report."""
