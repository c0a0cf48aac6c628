"""Plain-Python graph algorithms used only by the tests, as independent references."""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np


def pagerank(edges: dict[tuple[str, str], float], alpha=0.85, tol=1e-6, max_iter=100, steps=None):
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    n = len(nodes)
    out_w = defaultdict(float)
    for (a, _), w in edges.items():
        out_w[a] += max(w, 0.0)
    r = {v: 1.0 / n for v in nodes}
    for step in range(steps or max_iter):
        dangling = sum(r[v] for v in nodes if out_w[v] <= 0)
        new = {v: (1 - alpha) / n + alpha * dangling / n for v in nodes}
        for (a, b), w in edges.items():
            if out_w[a] > 0 and w > 0:
                new[b] += alpha * r[a] * w / out_w[a]
        err = sum(abs(new[v] - r[v]) for v in nodes)
        r = new
        if steps is None and err < n * tol:
            return r
    if steps is None:
        raise RuntimeError("no convergence")
    return r


def exact_pagerank(edges: dict[tuple[str, str], float], alpha=0.85):
    """PageRank as the solution of its linear equations."""
    at = {v: i for i, v in enumerate(sorted({v for pair in edges for v in pair}))}
    n = len(at)
    passed = np.zeros((n, n))
    for (a, b), w in edges.items():
        passed[at[b], at[a]] = max(w, 0.0)
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.where(out > 0, out, 1), 1 / n)
    r = np.linalg.solve(np.eye(n) - alpha * passed, np.full(n, (1 - alpha) / n))
    return {v: r[i] for v, i in at.items()}


def betweenness(edges: dict[tuple[str, str], int]):
    """Brandes with Dijkstra on integer lengths; edges of length <= 0 carry no paths."""
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    adj = defaultdict(list)
    for (a, b), w in edges.items():
        if w > 0:
            adj[a].append((b, w))
    bc = dict.fromkeys(nodes, 0.0)
    for s in nodes:
        dist, sigma, preds, order = {s: 0}, defaultdict(float), defaultdict(list), []
        sigma[s] = 1.0
        heap, done = [(0, s)], set()
        while heap:
            d, v = heapq.heappop(heap)
            if v in done:
                continue
            done.add(v)
            order.append(v)
            for w, length in adj[v]:
                nd = d + length
                if w not in dist or nd < dist[w]:
                    dist[w], sigma[w], preds[w] = nd, sigma[v], [v]
                    heapq.heappush(heap, (nd, w))
                elif nd == dist[w]:
                    sigma[w] += sigma[v]
                    preds[w].append(v)
        delta = defaultdict(float)
        for w in reversed(order):
            for v in preds[w]:
                delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                bc[w] += delta[w]
    n = len(nodes)
    scale = 1.0 / ((n - 1) * (n - 2)) if n >= 3 else 0.0
    return {v: bc[v] * scale for v in nodes}


def greedy_communities(pairs: set[tuple[str, str]]):
    """One merge at a time: largest 2mL - D_a D_b, ties by smaller then larger least member."""
    m = len(pairs)
    deg = defaultdict(int)
    for a, b in pairs:
        deg[a] += 1
        deg[b] += 1
    comm = {v: v for v in deg}
    members = {v: {v} for v in deg}
    d = dict(deg)
    links = defaultdict(int)
    for a, b in pairs:
        links[(min(a, b), max(a, b))] += 1
    while links:
        best = min(links, key=lambda p: (-(2 * m * links[p] - d[p[0]] * d[p[1]]), p[0], p[1]))
        if 2 * m * links[best] - d[best[0]] * d[best[1]] < 0:
            break
        keep, gone = best
        members[keep] |= members.pop(gone)
        d[keep] += d.pop(gone)
        new_links = defaultdict(int)
        for (a, b), c in links.items():
            a = keep if a == gone else a
            b = keep if b == gone else b
            if a != b:
                new_links[(min(a, b), max(a, b))] += c
        links = new_links
    for label, ms in members.items():
        for v in ms:
            comm[v] = label
    sizes = defaultdict(int)
    for v, c in comm.items():
        sizes[c] += 1
    order = sorted(sizes, key=lambda c: (-sizes[c], c))
    number = {c: i for i, c in enumerate(order)}
    return {v: number[c] for v, c in comm.items()}
