"""Re-export the Bloom filter that prefilters texts by join key, so that most avoid the shuffle."""

from labtrail.operators.sieve import Sifted, sift

__all__ = ["Sifted", "sift"]
