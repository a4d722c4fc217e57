"""Graph analysis of patient transitions between providers."""

from wardlake.network.referrals import provider_communities, provider_referral_rank

__all__ = ["provider_communities", "provider_referral_rank"]
