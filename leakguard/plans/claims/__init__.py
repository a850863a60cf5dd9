"""Money lost outside the invoice itself: commissions, disputes and overdue accounts."""
