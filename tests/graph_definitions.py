"""Plain-Python PageRank and betweenness, written from the definitions, for checks."""

from __future__ import annotations

from collections import defaultdict, deque


def pagerank(vertices, weighted_edges, damping=0.85, iterations=20):
    """``weighted_edges``: iterable of (u, v, w); parallel edges are summed."""
    w = defaultdict(float)
    for u, v, x in weighted_edges:
        w[(u, v)] += x
    out = defaultdict(float)
    for (u, _), x in w.items():
        out[u] += x
    rank = {v: 1 - damping for v in vertices}
    for _ in range(iterations - 1):
        nxt = {v: 0.0 for v in vertices}
        for (u, v), x in w.items():
            if u in rank and v in nxt and x > 0:
                nxt[v] += rank[u] * x / out[u]
        rank = {v: (1 - damping) + damping * nxt[v] for v in vertices}
    return rank


def betweenness(vertices, edges, collapse=False):
    """``edges``: iterable of (u, v), one per parallel edge; self-loops ignored."""
    m = defaultdict(float)
    for u, v in edges:
        if u != v:
            m[(u, v)] = 1.0 if collapse else m[(u, v)] + 1.0
    succ = defaultdict(list)
    for (u, v), x in m.items():
        succ[u].append((v, x))
    score = {v: 0.0 for v in vertices}
    for s in vertices:
        dist, sigma, order = {s: 0}, defaultdict(float), []
        sigma[s] = 1.0
        preds = defaultdict(list)
        queue = deque([s])
        while queue:
            u = queue.popleft()
            order.append(u)
            for v, x in succ[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    queue.append(v)
                if dist[v] == dist[u] + 1:
                    sigma[v] += sigma[u] * x
                    preds[v].append((u, x))
        delta = defaultdict(float)
        for v in reversed(order):
            for u, x in preds[v]:
                delta[u] += x * sigma[u] / sigma[v] * (1 + delta[v])
            if v != s:
                score[v] += delta[v]
    return score
