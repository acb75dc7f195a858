"""Spark jobs against independent DuckDB statements of the same results."""

import pytest

from table_compare import assert_same
from tokenlake.plans import analytics, decoding, holdings, nft, quality, revisions, state, transactions, views

CASES = [
    (decoding.decode_transfer, decoding.DECODE_TRANSFER_SQL),
    (state.balances, state.BALANCES_SQL),
    (state.l2_balances, state.L2_BALANCES_SQL),
    (state.total_supply, state.TOTAL_SUPPLY_SQL),
    (state.allowances, state.ALLOWANCES_SQL),
    (state.current_votes, state.CURRENT_VOTES_SQL),
    (state.current_delegates, state.CURRENT_DELEGATES_SQL),
    (state.vote_checkpoints, state.VOTE_CHECKPOINTS_SQL),
    (state.num_checkpoints, state.NUM_CHECKPOINTS_SQL),
    (state.past_votes, state.PAST_VOTES_SQL),
    (state.past_total_supply, state.PAST_TOTAL_SUPPLY_SQL),
    (decoding.decode_rejects, decoding.DECODE_REJECTS_SQL),
    (decoding.route_events, decoding.ROUTE_EVENTS_SQL),
    (transactions.label_transactions, transactions.LABEL_TRANSACTIONS_SQL),
    (quality.rollback_retractions, quality.ROLLBACK_RETRACTIONS_SQL),
    (analytics.balance_history, analytics.BALANCE_HISTORY_SQL),
    (analytics.holder_counts_daily, analytics.HOLDER_COUNTS_DAILY_SQL),
    (analytics.supply_changes_daily, analytics.SUPPLY_CHANGES_DAILY_SQL),
    (analytics.repeat_claimants, analytics.REPEAT_CLAIMANTS_SQL),
    (quality.duplicate_deliveries, quality.DUPLICATE_DELIVERIES_SQL),
    (quality.ingest_lag_daily, quality.INGEST_LAG_DAILY_SQL),
    (quality.contract_activity_monthly, quality.CONTRACT_ACTIVITY_MONTHLY_SQL),
    (quality.reorg_report, quality.REORG_REPORT_SQL),
    (nft.nft_current_owners, nft.NFT_CURRENT_OWNERS_SQL),
    (views.all_transfers, views.ALL_TRANSFERS_SQL),
    (analytics.airdrop_collectors, analytics.AIRDROP_COLLECTORS_SQL),
    (analytics.token_velocity_daily, analytics.TOKEN_VELOCITY_DAILY_SQL),
    (holdings.holder_concentration_by_token, holdings.HOLDER_CONCENTRATION_SQL),
    (holdings.delegate_turnover_monthly, holdings.DELEGATE_TURNOVER_SQL),
    (holdings.approval_spend_gap, holdings.APPROVAL_SPEND_GAP_SQL),
    (revisions.daily_volume_revisions, revisions.DAILY_VOLUME_REVISIONS_SQL),
    (transactions.l2_events_with_transactions, transactions.L2_EVENTS_WITH_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, duck, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck, sql)
