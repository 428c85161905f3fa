"""Landed-response parsers and list readers against reference SQL run by DuckDB."""

from __future__ import annotations

import pytest
from conftest import assert_same

from ledgerline.operators import quality as q
from ledgerline.sources import chain as c
from ledgerline.sources import feeds as f
from ledgerline.sources import landed as lp
from ledgerline.sources import marketplace as m
from ledgerline.sources import social as s

CASES = [
    (m.src_games_job, m.SRC_GAMES_SQL),
    (m.src_contract_list_job, m.SRC_CONTRACT_LIST_SQL),
    (m.src_fees_job, m.SRC_FEES_SQL),
    (m.src_contracts_job, m.SRC_CONTRACTS_SQL),
    (m.src_payment_tokens_job, m.SRC_PAYMENT_TOKENS_SQL),
    (s.norm_invite_codes_job, s.NORM_INVITE_CODES_SQL),
    (m.filter_event_collection_job, m.FILTER_EVENT_COLLECTION_SQL),
    (m.filter_event_time_job, m.FILTER_EVENT_TIME_SQL),
    (m.filter_event_type_job, m.FILTER_EVENT_TYPE_SQL),
    (m.src_collections_job, m.SRC_COLLECTIONS_SQL),
    (m.src_listings_job, m.SRC_LISTINGS_SQL),
    (c.src_sales_job, c.SRC_SALES_SQL),
    (c.join_block_time_job, c.JOIN_BLOCK_TIME_SQL),
    (c.filter_sales_job, c.FILTER_SALES_SQL),
    (c.sort_by_block_job, c.SORT_BY_BLOCK_SQL),
    (c.norm_amounts_job, c.NORM_AMOUNTS_SQL),
    (c.src_erc20_transfers_job, c.SRC_ERC20_TRANSFERS_SQL),
    (c.norm_chain_names_job, c.NORM_CHAIN_NAMES_SQL),
    (c.filter_supported_chain_job, c.FILTER_SUPPORTED_CHAIN_SQL),
    (s.src_active_wallets_job, s.SRC_ACTIVE_WALLETS_SQL),
    (s.src_discord_members_job, s.SRC_DISCORD_MEMBERS_SQL),
    (m.join_contract_collections_job, m.JOIN_CONTRACT_COLLECTIONS_SQL),
    (q.dedupe_first_job, q.DEDUPE_FIRST_SQL),
    (f.limit_pages_job, f.LIMIT_PAGES_SQL),
    (f.limit_records_job, f.LIMIT_RECORDS_SQL),
    (f.norm_timestamps_job, f.NORM_TIMESTAMPS_SQL),
    (lp.src_pages_job, lp.SRC_PAGES_SQL),
    (s.src_telegram_members_job, s.SRC_TELEGRAM_MEMBERS_SQL),
]


@pytest.mark.parametrize("root_name", ["sf001", "sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_source_against_reference_sql(spark, request, root_name, job, sql):
    root = request.getfixturevalue(root_name)
    assert_same(job(spark, root), root, sql)
