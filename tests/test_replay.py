"""Scenario and property-based tests for replaying messages into the cases table."""

from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from casewatch.operators import cases, messages
from casewatch.schemas import CASES, MESSAGE_LOG
from tests.support import builders as b
from tests.support import plain_model as model
from tests.support.results import assert_same_rows, select_columns, collect_rows

COMPARED_COLUMNS = (
    "case_id",
    "state",
    "changed_at",
    "changed_nanos",
    "reminder_count",
    "created_at",
)
NINE, TEN = "2024-01-01T09:00", "2024-01-01T10:00"

state_strategy = st.sampled_from(["A", "B"])
times = st.sampled_from(["2024-01-01T08:00", NINE, f"{NINE}:00.000000001", TEN])
listed_cases_strategy = st.lists(
    st.builds(b.listed_case, st.just("<id>"), state_strategy, times), max_size=2
)
message_strategy = st.one_of(
    st.builds(b.change, st.just("<id>"), state_strategy, times),
    st.just(b.discard("<id>")),
    st.lists(
        st.builds(b.employer, listed_cases_strategy, listed_cases_strategy), max_size=2
    ).map(lambda employers: b.snapshot(*employers)),
)


def test_replay_handles_ordering_discard_and_snapshot_edge_cases(spark, rules):
    log_df = b.make_log_df(
        spark,
        *(b.change("older", "first", TEN), b.change("older", "second", NINE)),
        *(b.change("tie", "first"), b.change("tie", "second")),
        *(b.change("nano", "first"), b.change("nano", "second", f"{TEN}:00.000000001")),
        *(
            b.change("back", "first", TEN),
            b.discard("back"),
            b.change("back", "second", NINE),
        ),
        b.discard("unknown"),
        b.change("reminded", "again", NINE),
        b.snapshot(b.employer([b.listed_case("both")], [b.listed_case("both")])),
        b.snapshot(
            b.employer([], [b.listed_case("moved")]),
            b.employer([b.listed_case("moved", "second")]),
        ),
        b.snapshot(
            b.employer([b.listed_case("rejected")], [], [b.listed_payment(status=None)])
        ),
    )
    stored_df = b.make_df(
        spark,
        CASES,
        [b.stored_case("omitted"), b.stored_case("reminded", reminder_count=1)],
    )
    result_df = cases.apply_effects(
        stored_df,
        cases.compute_batch_effects_with_payloads(messages.parse_batch(log_df)),
        rules,
    )
    assert {
        row.case_id: (row.state, row.reminder_count) for row in result_df.collect()
    } == {
        "older": ("first", 0),
        "tie": ("first", 0),
        "nano": ("second", 0),
        "back": ("second", 0),
        "moved": ("second", 0),
        "omitted": (b.FIXED_STATE, 0),
        "reminded": (b.FIXED_STATE, 1),
    }


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    case_histories=st.lists(
        st.tuples(st.booleans(), st.lists(message_strategy, max_size=5)),
        min_size=25,
        max_size=40,
    )
)
def test_batch_replay_matches_sequential_replay(spark, rules, case_histories):
    stored_cases = [
        b.stored_case(str(n), reminder_count=3)
        for n, (is_stored, _) in enumerate(case_histories)
        if is_stored
    ]
    log_rows = b.log_rows(
        b.serialize_message(m).replace("<id>", str(n))
        for n, (_, case_messages) in enumerate(case_histories)
        for m in case_messages
    )
    for row in log_rows:
        row["arrived_at"] -= timedelta(seconds=row["seq"])
    effects = cases.compute_batch_effects_with_payloads(
        messages.parse_batch(b.make_df(spark, MESSAGE_LOG, log_rows[::-1]))
    )
    result_df = cases.apply_effects(
        b.make_df(spark, CASES, stored_cases), effects, rules
    )
    assert_same_rows(
        collect_rows(result_df.select(*COMPARED_COLUMNS)),
        select_columns(
            model.replay(stored_cases, model.mutations(log_rows)).values(),
            *COMPARED_COLUMNS,
        ),
    )
