"""Business logic as DataFrame plans: commerce, learning, catalog and transaction log."""
