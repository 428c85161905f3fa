"""Small text and collection normalisers: chain names, invite codes, maps, lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marketplace chain name -> node-provider chain name.
PROVIDER_CHAINS = {"ethereum": "eth-mainnet", "polygon": "polygon-mainnet", "arbitrum": "arb-mainnet"}

# Chains the node provider accepts for sales and transfers.
SUPPORTED_CHAINS = ["eth-mainnet", "polygon-mainnet", "arb-mainnet", "starknet-mainnet", "opt-mainnet"]

INVITE_PREFIX = "discord.com/invite/"


def provider_chain(col: Column) -> Column:
    """Exact-match lookup; anything else (case variants included) is NULL."""
    pairs = []
    for k, v in PROVIDER_CHAINS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col)


def is_supported_chain(col: Column) -> Column:
    return F.coalesce(col.isin(*SUPPORTED_CHAINS), F.lit(False))


def invite_code(col: Column) -> Column:
    """Word characters (any script) right after the first ``discord.com/invite/``."""
    at = F.instr(col, INVITE_PREFIX)
    rest = F.when(at > 0, F.substr(col, at + F.lit(len(INVITE_PREFIX)), F.length(col)))
    code = F.regexp_extract(rest, r"^[\p{L}\p{N}_]+", 0)
    return F.when(code != "", code)


def drop_null_entries(col: Column) -> Column:
    """Map without entries whose value is NULL; zeros and empty strings stay."""
    return F.map_filter(col, lambda _k, v: v.isNotNull())


def _is_list(x: Column) -> Column:
    return F.startswith(F.schema_of_variant(x), F.lit("ARRAY"))


def flatten_one_level(col: Column) -> Column:
    """For an array of variants: plain items first, then the items of each inner list."""
    plain = F.filter(col, lambda x: ~_is_list(x))
    inner = F.transform(F.filter(col, _is_list), lambda x: F.variant_get(x, "$", "array<variant>"))
    return F.concat(plain, F.flatten(inner))
