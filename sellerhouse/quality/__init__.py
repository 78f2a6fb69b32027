"""Data quality audits, which report issues without fixing them, and opt-in cleaning steps."""
