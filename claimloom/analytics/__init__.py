"""Cost, provider, member and referral analytics that complement the features."""
