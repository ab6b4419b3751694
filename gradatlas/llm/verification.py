"""Checking the candidates of a similarity join inside tasks, one bounded tile at a time."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa

from gradatlas.llm.prefixes import PrefixScheme

LINKS_SCHEMA = pa.schema({"src": pa.int64(), "dst": pa.int64()})
PAIRS_SCHEMA = pa.schema(
    {"set_id": pa.int64(), "other_id": pa.int64(), "similarity": pa.float64()}
)


@dataclass
class TileMember:
    """A set in a tile. Hosts are indexed, and the sets that ``probe`` are looked up among them."""

    tile: tuple[int, int]
    is_host: bool
    probes: bool
    place: int
    component: int
    size: int
    shared: np.ndarray
    signatures: list[int]


def spanning_links(
    batches: Iterator[pa.RecordBatch], scheme: PrefixScheme
) -> Iterator[pa.RecordBatch]:
    """Enough verified links to connect all that is linked in each tile. Hosts must come first."""
    return _probe_tiles(batches, scheme, _HostIndex.link, LINKS_SCHEMA)


def similar_pairs(
    batches: Iterator[pa.RecordBatch], scheme: PrefixScheme
) -> Iterator[pa.RecordBatch]:
    """Every similar pair of each tile once, named by components. Hosts must come first."""
    return _probe_tiles(batches, scheme, _HostIndex.pair, PAIRS_SCHEMA)


def _probe_tiles(
    batches: Iterator[pa.RecordBatch],
    scheme: PrefixScheme,
    probe: Callable[["_HostIndex", TileMember], Iterator[tuple]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for _, members in groupby(_members(batches), attrgetter("tile")):
        links, index = [], None
        for is_host, sets in groupby(members, attrgetter("is_host")):
            if is_host:
                sets = list(sets)
                index = _HostIndex(sets, scheme)
            links += [
                link
                for member in sets
                if member.probes
                for link in probe(index, member)
            ]
        if links:
            yield pa.record_batch(list(zip(*links)), schema=schema)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[TileMember]:
    names = (
        "block",
        "lane",
        "is_host",
        "probes",
        "place",
        "component",
        "size",
        "shared",
    )
    for batch in batches:
        columns = [
            batch[name].to_numpy(zero_copy_only=False).tolist() for name in names
        ]
        for block, lane, *plain, shared, signatures in zip(
            *columns, batch["signatures"]
        ):
            tokens = np.frombuffer(shared, np.int64)
            yield TileMember(
                (block, lane), *plain, tokens, signatures.values.to_numpy().tolist()
            )


class _HostIndex:
    """Inverted lists of the hosts' signatures, their tokens as a table, and a union-find."""

    def __init__(self, hosts: list[TileMember], scheme: PrefixScheme):
        self._scheme = scheme
        self._places = np.array([host.place for host in hosts])
        self._sizes = np.array([host.size for host in hosts])
        self._components = np.array([host.component for host in hosts])
        self._merged_into: dict[int, int] = {}

        self._holders: dict[int, int] = defaultdict(int)
        for number, host in enumerate(hosts):
            bit = 1 << number
            for signature in host.signatures:
                self._holders[signature] |= bit

        tokens = np.concatenate([host.shared for host in hosts])
        self._tokens, codes = np.unique(tokens, return_inverse=True)
        owners = np.repeat(np.arange(len(hosts)), [len(host.shared) for host in hosts])
        self._holds = np.zeros((len(self._tokens), len(hosts)), bool)
        self._holds[codes, owners] = True

    def link(self, member: TileMember) -> Iterator[tuple[int, int]]:
        """One link to each other component with a host that is a candidate and similar enough."""
        component = member.component
        while component in self._merged_into:
            component = self._merged_into[component]
        for host, _ in self._similar(member, self._components != component):
            other = int(self._components[host])
            if other != component:
                self._merged_into[component] = other
                self._components[self._components == component] = other
                component = other
                yield member.place, int(self._places[host])

    def pair(self, member: TileMember) -> Iterator[tuple[int, int, float]]:
        """A pair with each similar host that is placed earlier, and their Jaccard similarity."""
        for host, overlap in self._similar(member, self._places < member.place):
            names = sorted([member.component, int(self._components[host])])
            yield *names, overlap / (member.size + int(self._sizes[host]) - overlap)

    def _similar(
        self, member: TileMember, eligible: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """The ``eligible`` hosts that are candidates and similar enough, each with the overlap."""
        candidates = np.flatnonzero(self._sharing(member) & eligible)
        if not len(candidates):
            return
        codes = np.searchsorted(self._tokens[:-1], member.shared)
        common = codes[self._tokens[codes] == member.shared]
        overlaps = self._holds[common][:, candidates].sum(axis=0)
        similar = self._scheme.is_similar(
            overlaps, member.size, self._sizes[candidates]
        )
        yield from zip(candidates[similar].tolist(), overlaps[similar].tolist())

    def _sharing(self, member: TileMember) -> np.ndarray:
        holders = 0
        for signature in member.signatures:
            holders |= self._holders.get(signature, 0)
        hosts = len(self._places)
        packed = np.frombuffer(holders.to_bytes(hosts // 8 + 1, "little"), np.uint8)
        return np.unpackbits(packed, count=hosts, bitorder="little").view(bool)
