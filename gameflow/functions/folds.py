"""Running folds (prefix scans) over arrays, for rules where each step depends on the last."""

_CHUNK_SIZE = 64


def running_fold_sql(array_col: str, step_sql: str, state_type: str) -> str:
    """Build SQL that returns the state after each element of the non-empty array ``array_col``.

    The initial state is null, and ``step_sql`` computes the next one from ``state`` and ``item``.
    Appending to an array copies it, so a single pass would take quadratic time. Instead, the first
    pass records the initial state of each small chunk and the second computes the states within it.
    """
    starts = f"sequence(1, size({array_col}), {_CHUNK_SIZE})"
    chunk = f"slice({array_col}, start, {_CHUNK_SIZE})"

    def append_state(items_sql: str) -> str:
        next_state = f"aggregate({items_sql}, element_at(states, -1), (state, item) -> {step_sql})"
        return f"concat(states, array({next_state}))"

    initial = f"array(CAST(NULL AS {state_type}))"
    start_states = (
        f"aggregate({starts}, {initial}, (states, start) -> {append_state(chunk)})"
    )
    states = f"aggregate({chunk}, array(before), (states, one) -> {append_state('array(one)')})"
    scan_chunk = f"(start, before) -> IF(start IS NULL, array(), slice({states}, 2, {_CHUNK_SIZE}))"
    return f"flatten(zip_with({starts}, {start_states}, {scan_chunk}))"
