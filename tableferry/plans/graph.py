"""Load order of tables from their foreign keys.

The graph has one node per table, so it is computed on the Spark driver.
Tables on a cycle are loaded together: they get one depth, one more than
the deepest parent outside the cycle.  Self-references are ignored.
"""

from __future__ import annotations


def _strongly_connected(nodes: list[str], parents: dict[str, set[str]]) -> list[list[str]]:
    """Tarjan's algorithm, iterative."""
    index, low, on_stack, stack, out = {}, {}, set(), [], []
    counter = 0
    for root in nodes:
        if root in index:
            continue
        work = [(root, iter(sorted(parents.get(root, ()))))]
        index[root] = low[root] = counter
        counter += 1
        stack.append(root)
        on_stack.add(root)
        while work:
            node, it = work[-1]
            advanced = False
            for nxt in it:
                if nxt not in index:
                    index[nxt] = low[nxt] = counter
                    counter += 1
                    stack.append(nxt)
                    on_stack.add(nxt)
                    work.append((nxt, iter(sorted(parents.get(nxt, ())))))
                    advanced = True
                    break
                if nxt in on_stack:
                    low[node] = min(low[node], index[nxt])
            if advanced:
                continue
            work.pop()
            if work:
                low[work[-1][0]] = min(low[work[-1][0]], low[node])
            if low[node] == index[node]:
                comp = []
                while True:
                    x = stack.pop()
                    on_stack.discard(x)
                    comp.append(x)
                    if x == node:
                        break
                out.append(comp)
    return out


def load_depths(tables: list[str], edges: list[tuple[str, str]]) -> dict[str, int]:
    """Depth per table: 0 without parents, else 1 + the deepest parent; a cycle shares one depth."""
    nodes = sorted(set(tables) | {c for c, _ in edges} | {p for _, p in edges})
    parents: dict[str, set[str]] = {n: set() for n in nodes}
    for child, parent in edges:
        if child != parent:
            parents[child].add(parent)
    comps = _strongly_connected(nodes, parents)
    comp_of = {n: i for i, comp in enumerate(comps) for n in comp}
    depth: dict[int, int] = {}
    # Tarjan emits components after all components they reach (their parents).
    for i, comp in enumerate(comps):
        outside = {comp_of[p] for n in comp for p in parents[n]} - {i}
        depth[i] = 1 + max(depth[j] for j in outside) if outside else 0
    return {n: depth[comp_of[n]] for n in nodes}


def load_order(tables: list[str], edges: list[tuple[str, str]]) -> list[tuple[str, int, int]]:
    """(table, depth, 1-based load position) sorted by depth, then name."""
    depths = load_depths(tables, edges)
    ordered = sorted(((t, depths[t]) for t in tables), key=lambda x: (x[1], x[0]))
    return [(t, d, i + 1) for i, (t, d) in enumerate(ordered)]
