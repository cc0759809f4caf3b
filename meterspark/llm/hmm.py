"""A hidden Markov model over integer symbols, vectorized across sequences.

The forward and backward passes advance all sequences together, so the longest sequence determines
the number of steps. Long sequences are therefore split into blocks that are processed in parallel.
The result is still exact: each block's transfer matrix propagates the state distribution across
block boundaries in both directions.
"""

from dataclasses import dataclass

import numpy as np

from meterspark.llm.batches import offsets, expand_run_lengths

# Sequences longer than LONGEST_WHOLE symbols are split into blocks of BLOCK symbols.
LONGEST_WHOLE, BLOCK = 4096, 256


class PackedSequences:
    """Non-empty sequences packed in time-major order, so each time step's symbols are contiguous.

    Each unsplit sequence and each block occupies one lane. Lanes are sorted by descending length,
    so the active lanes at a step are a prefix of those at the previous step. ``cut`` lists the
    lanes that hold blocks, ``seams`` the lane pairs of adjacent blocks, and ``seam_places`` the
    packed index of the last symbol of each pair's first block.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        max_unsplit_length: int = LONGEST_WHOLE,
        block: int = BLOCK,
    ):
        widths = np.where(lengths > max_unsplit_length, block, lengths)
        seq_index, block_index = expand_run_lengths(-(-lengths // widths))
        sizes = np.minimum(
            lengths[seq_index] - block_index * widths[seq_index], widths[seq_index]
        )
        order = np.argsort(-sizes, kind="stable")
        active_counts = len(sizes) - np.bincount(sizes).cumsum()[:-1]
        step, lane = expand_run_lengths(active_counts)
        self.sequence = seq_index[order][lane]
        self.symbols = symbols[offsets(sizes)[order][lane] + step].astype(np.int64)
        self.steps = list(zip(offsets(active_counts).tolist(), active_counts.tolist()))

        lanes = np.argsort(order)
        next_blocks = np.flatnonzero(block_index)
        self.cut = np.sort(lanes[sizes < lengths[seq_index]])
        self.seams = np.column_stack([lanes[next_blocks - 1], lanes[next_blocks]])
        self.seam_places = (
            offsets(active_counts)[sizes[next_blocks - 1] - 1] + lanes[next_blocks - 1]
        )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by its initial, transition and emission probabilities.

    These are indexed as ``start[state]``, ``moves[state, next]`` and ``emissions[symbol, state]``.
    """

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, batch: PackedSequences) -> np.ndarray:
        """Compute each sequence's exact log10 likelihood from its forward scaling factors."""
        _, scales = self._forward(batch, self._lane_ends(batch)[0])
        return np.bincount(batch.sequence, np.log10(scales[:, 0]))

    def expected_counts(self, batch: PackedSequences) -> np.ndarray:
        """Return the expected initial state, transition and emission counts, stacked in one table."""
        priors, end_messages = self._lane_ends(batch)
        state_probs, scales = self._forward(batch, priors)
        counts = np.zeros((1 + len(self.moves) + len(self.emissions), len(self.moves)))
        start_counts, transition_counts, emission_counts = unstack_parameters(counts)
        prev_lanes, next_lanes = batch.seams.T
        transition_counts += state_probs[batch.seam_places].T.dot(
            end_messages[prev_lanes]
        )
        backward = end_messages.dot(self.moves.T)
        for (offset, size), (prev_offset, _) in zip(
            batch.steps[:0:-1], batch.steps[-2::-1]
        ):
            step_slice = slice(offset, offset + size)
            state_probs[step_slice] *= backward[:size]
            message = self.emissions.take(batch.symbols[step_slice], axis=0)
            message *= backward[:size]
            message /= scales[step_slice]
            transition_counts += state_probs[prev_offset : prev_offset + size].T.dot(
                message
            )
            message.dot(self.moves.T, out=backward[:size])
        state_probs[: len(backward)] *= backward
        start_counts += np.delete(state_probs[: len(backward)], next_lanes, axis=0).sum(
            axis=0
        )
        transition_counts *= self.moves
        for state, posterior in enumerate(state_probs.T):
            emission_counts[:, state] = np.bincount(
                batch.symbols, posterior, len(emission_counts)
            )
        return counts

    def _forward(
        self, batch: PackedSequences, priors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the filtered state distribution and predictive probability of each symbol."""
        state_probs = self.emissions.take(batch.symbols, axis=0)
        scales = np.empty((len(state_probs), 1))
        ones = np.ones((len(self.moves), 1))
        for offset, size in batch.steps:
            step_probs = state_probs[offset : offset + size]
            step_probs *= priors[:size]
            step_probs /= step_probs.dot(ones, out=scales[offset : offset + size])
            priors = step_probs.dot(self.moves)
        return state_probs, scales

    def _lane_ends(self, batch: PackedSequences) -> tuple[np.ndarray, np.ndarray]:
        """Compute each lane's boundary conditions from the symbols before and after it.

        Returns the prior over the lane's first state and the scaled backward message at its end:
        the likelihood of the rest of the sequence given each possible next state, divided by its
        expected value.
        """
        priors = np.tile(self.start, (batch.steps[0][1], 1))
        end_messages = np.ones_like(priors)
        boundaries = batch.seams.tolist()
        transfers = dict(zip(batch.cut.tolist(), self._transfers(batch)))
        for prev_lane, next_lane in boundaries:
            prior = priors[prev_lane].dot(transfers[prev_lane])
            priors[next_lane] = prior / prior.sum()
        for prev_lane, next_lane in reversed(boundaries):
            message = transfers[next_lane].dot(end_messages[next_lane])
            end_messages[prev_lane] = message / priors[next_lane].dot(message)
        return priors, end_messages

    def _transfers(self, batch: PackedSequences) -> np.ndarray:
        """Return each block's transfer matrix, P(block, next state | first state), up to scale."""
        num_states = len(self.moves)
        products = np.tile(np.eye(num_states), (len(batch.cut), 1, 1))
        ones = np.ones((num_states**2, 1))
        for offset, size in batch.steps:
            if not (num_active := batch.cut.searchsorted(size)):
                break
            product = products[:num_active]
            emission_probs = self.emissions.take(
                batch.symbols[offset + batch.cut[:num_active]], axis=0
            )
            emission_probs /= product.reshape(num_active, -1).dot(ones)
            weighted = (product * emission_probs[:, None]).reshape(-1, num_states)
            weighted.dot(self.moves, out=product.reshape(-1, num_states))
        return products


def unstack_parameters(table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return views of a stacked table's start row, transition rows and emission rows."""
    num_states = table.shape[1]
    return table[0], table[1 : 1 + num_states], table[1 + num_states :]
