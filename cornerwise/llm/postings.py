"""Set operations on posting lists (ascending, distinct IDs) using galloping search (Demaine et al., 2000).

A merge takes one step per run of IDs unique to one list, so merging a short list with a long one is cheap.
"""

from bisect import bisect_left
from heapq import heapify, heappop, heappush


def galloping_search(ids: list[int], target: int, start: int) -> int:
    """Return the first index at or after `start` whose ID is at least `target`, using exponential search."""
    step, end = 1, start
    while end < len(ids) and ids[end] < target:
        start, end, step = end + 1, end + step, 2 * step
    return bisect_left(ids, target, start, min(end, len(ids)))


def union(*posting_lists: list[int]) -> list[int]:
    """Return the sorted union. Each merge step gallops the list with the smallest head to the next smallest head."""
    heap = [
        (ids[0], list_index, 0) for list_index, ids in enumerate(posting_lists) if ids
    ]
    heapify(heap)
    merged = []
    while heap:
        head, list_index, start = heappop(heap)
        ids = posting_lists[list_index]
        end = galloping_search(ids, heap[0][0], start + 1) if heap else len(ids)
        is_duplicate = bool(merged) and merged[-1] == head
        merged += ids[start + is_duplicate : end]
        if end < len(ids):
            heappush(heap, (ids[end], list_index, end))
    return merged


def difference(ids: list[int], excluded: list[int]) -> list[int]:
    """Return the `ids` that are not in `excluded`, alternating galloping searches between the two lists."""
    result, start, excluded_pos = [], 0, 0
    while start < len(ids) and (
        excluded_pos := galloping_search(excluded, ids[start], excluded_pos)
    ) < len(excluded):
        end = galloping_search(ids, excluded[excluded_pos], start)
        result += ids[start:end]
        start = end + (end < len(ids) and ids[end] == excluded[excluded_pos])
    return result + ids[start:]


def intersection_size(ids: list[int], other_ids: list[int]) -> int:
    """Return the number of IDs present in both lists."""
    return len(ids) - len(difference(ids, other_ids))


def group_by_frequency(*posting_lists: list[int]) -> list[list[int]]:
    """Group IDs by frequency: element `i` of the result holds the IDs present in exactly `i + 1` lists."""
    buckets = []
    for ids in posting_lists:
        promoted = difference(ids, union(*buckets))
        for i, bucket in enumerate(buckets):
            unmatched = difference(bucket, ids)
            buckets[i], promoted = union(unmatched, promoted), difference(
                bucket, unmatched
            )
        buckets.append(promoted)
    return buckets
