"""Plain-Python breadth-first brute-force computations for small graphs (test helpers)."""

from collections import defaultdict, deque


def adjacency(edges):
    adj = defaultdict(set)
    for s, d in edges:
        adj[s].add(d)
        adj[d].add(s)
    return adj


def betweenness(edges, split="equal"):
    """Edge betweenness summed over roots and halved, equal or path-count split."""
    adj = adjacency(edges)
    total = defaultdict(float)
    for root in adj:
        dist, sigma, order = {root: 0}, {root: 1.0}, [root]
        queue = deque([root])
        while queue:
            v = queue.popleft()
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    sigma[w] = 0.0
                    queue.append(w)
                    order.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
        credit = {v: 1.0 for v in order}
        for w in reversed(order):
            parents = [p for p in adj[w] if dist.get(p) == dist[w] - 1]
            for p in parents:
                share = credit[w] / len(parents) if split == "equal" else credit[w] * sigma[p] / sigma[w]
                total[tuple(sorted((p, w)))] += share
                credit[p] += share
    return {e: v / 2 for e, v in total.items()}


def components(edges, vertices=()):
    adj = adjacency(edges)
    for v in vertices:
        adj.setdefault(v, set())
    label = {}
    for v in sorted(adj):
        if v in label:
            continue
        seen, queue = {v}, deque([v])
        while queue:
            x = queue.popleft()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    queue.append(y)
        for x in seen:
            label[x] = min(seen)
    return label
