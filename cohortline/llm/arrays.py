"""SQL expression builders for per-row array operations that run in linear time."""

_SCAN_BLOCK_SIZE = 256


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``body`` with ``name`` bound to ``value``.

    The value is evaluated once. A separate column would not guarantee that, because Spark may
    inline its expression into a lambda and re-evaluate it for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def _block_prefix_sums(values: str, initial: str) -> str:
    merge = "(_sums, _next) -> array_append(_sums, element_at(_sums, -1) + _next)"
    return f"aggregate({values}, array(bigint({initial})), {merge})"


def exclusive_prefix_sums(values: str) -> str:
    """Return SQL for the sum of all preceding elements at each position of an integer array.

    Appending to an array copies it, so the scan runs over short blocks and then over their totals.
    """
    blocks = (
        f"transform(sequence(0, size(_numbers), {_SCAN_BLOCK_SIZE}),"
        f" _from -> slice(_numbers, _from + 1, {_SCAN_BLOCK_SIZE}))"
    )
    totals = "transform(_blocks, _block -> aggregate(_block, 0L, (_sum, _next) -> _sum + _next))"
    block_scan = (
        f"slice({_block_prefix_sums('_block', '_carried[_place]')}, 1, size(_block))"
    )
    prefix_sums = f"flatten(transform(_blocks, (_block, _place) -> {block_scan}))"
    with_offsets = let("_carried", _block_prefix_sums(totals, "0"), prefix_sums)
    return let("_numbers", values, let("_blocks", blocks, with_offsets))
