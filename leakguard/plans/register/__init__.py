"""The exception register, its stable identities, the customer scorecard and serving queries."""
