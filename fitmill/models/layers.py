"""The two network shapes: their weights, and their forward and backward pass over a mini-batch.

A layer is a matrix with one row per output: the bias, then one weight per input. A network's
weights are all its layers in one flat vector, which is what tasks exchange and average.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise, product

import numpy as np

Layers = Sequence[np.ndarray]
Backward = Callable[[np.ndarray], list[np.ndarray]]
Forward = Callable[..., tuple[np.ndarray, Backward]]

# Positions that are pooled together, few enough to stay in the processor's cache.
_TILE = 1024
# Positions per product and inputs per gradient. BLAS would copy larger matrices before it began.
_STRIP, _BAND = 256, 40
_CACHE_LINE = 64


@dataclass(frozen=True)
class Dense:
    """Fully connected layers of the given sizes, inputs first, with ReLU between them."""

    sizes: Sequence[int]

    dtype = np.float64
    rows_at_once = 4096

    def shapes(self) -> list[tuple[int, int]]:
        return [(outputs, 1 + inputs) for inputs, outputs in pairwise(self.sizes)]

    def bind(self, layers: Layers, rows: int, learns: bool = False) -> Forward:
        """The forward pass with fixed weights, ``rows`` at a time; ``learns`` allows going back."""
        return partial(self.forward, layers)

    def forward(
        self,
        layers: Layers,
        rows: np.ndarray,
        random=None,
        adjust: Callable | None = None,
    ) -> tuple[np.ndarray, Backward]:
        """The class scores, and a function from their gradient to that of each layer."""
        inputs, values = [], rows.T
        for depth, layer in enumerate(layers):
            padded = np.ones((layer.shape[1], len(rows)))
            padded[1:] = np.maximum(values, 0) if depth else values
            inputs.append(padded)
            if adjust and depth < len(layers) - 1:
                adjust(layer, padded)
            values = layer @ padded

        def backward(error: np.ndarray) -> list[np.ndarray]:
            error = error.T
            gradients = [error @ inputs[-1].T]
            for depth in range(len(layers) - 1, 0, -1):
                error = ((layers[depth].T @ error) * (inputs[depth] > 0))[1:]
                gradients.insert(0, error @ inputs[depth - 1].T)
            return gradients

        return values.T, backward


@dataclass(frozen=True)
class Convolutional:
    """Padded 3-by-3 ReLU convolutions over deflated, square RGB images, then a linear head.

    All convolutions but the last are followed by 2-by-2 max-pooling. In training, whole channels
    and then single values of the last one are dropped at the two ``dropout`` rates.
    """

    side: int
    classes: int
    channels: Sequence[int] = (12, 12, 24)
    dropout: Sequence[float] = (0.2, 0.5)

    dtype = np.float32
    rows_at_once = 1

    def shapes(self) -> list[tuple[int, int]]:
        last_side = self.side >> (len(self.channels) - 1)
        kernels = [
            (after, 1 + 9 * before) for before, after in pairwise([3, *self.channels])
        ]
        return [*kernels, (self.classes, 1 + self.channels[-1] * last_side**2)]

    def bind(self, layers: Layers, images: int, learns: bool = False) -> Forward:
        """As ``Dense.bind``. Dropout applies if a ``random`` generator is given.

        All calls work in the same buffers, so a backward pass must precede the next forward one.
        """
        *kernels, head = layers
        stages = [
            _Convolution(
                kernel, images, self.side >> depth, 1 if kernel is kernels[-1] else 2
            )
            for depth, kernel in enumerate(kernels)
        ]
        flat = np.ones((images, head.shape[1]), head.dtype)

        def forward(
            rows: np.ndarray, random=None, adjust: Callable | None = None
        ) -> tuple:
            pixels = np.frombuffer(b"".join(map(zlib.decompress, rows[:, 0])), np.uint8)
            values = pixels.astype(head.dtype)
            values /= 127.5
            values -= 1
            planes = values.reshape(images, self.side, self.side, 3).transpose(
                3, 0, 1, 2
            )
            for stage in stages:
                if adjust:
                    stage.adjust(planes, adjust)
                planes = stage.forward(planes, learns)
            scale = 1
            if random:
                for rate, shape in zip(
                    self.dropout, [(*planes.shape[:2], 1, 1), planes.shape]
                ):
                    planes *= random.random(shape, np.float32) >= rate
                    scale *= np.float32(1 / (1 - rate))
                planes *= scale
            flat[:, 1:] = planes.swapaxes(0, 1).reshape(images, -1)

            def backward(error: np.ndarray) -> list[np.ndarray]:
                gradients = [np.einsum("ic,ij->cj", error, flat)]
                error = (error @ head)[:, 1:] * scale
                error = error.reshape(planes.swapaxes(0, 1).shape).swapaxes(0, 1)
                for stage in reversed(stages):
                    gradient, error = stage.backward(
                        error, to_input=stage is not stages[0]
                    )
                    gradients.insert(0, gradient)
                return gradients

            return flat @ head.T, backward

        return forward


Architecture = Dense | Convolutional


def split_layers(architecture: Architecture, weights: np.ndarray) -> list[np.ndarray]:
    """The layers as views of the flat weights."""
    shapes = architecture.shapes()
    ends = np.cumsum([outputs * inputs for outputs, inputs in shapes])
    return [
        part.reshape(shape) for part, shape in zip(np.split(weights, ends[:-1]), shapes)
    ]


def initial_weights(
    architecture: Architecture, sample: np.ndarray, seed: int
) -> np.ndarray:
    """Random hidden layers, fitted to the scale of a few training rows, and a head of zeros.

    Each hidden unit starts with unit variance and active on half of the sample (Kraehenbuehl et
    al. 2016). No unit begins dead, even on unscaled inputs, so training needs no restarts.
    """
    size = sum(outputs * inputs for outputs, inputs in architecture.shapes())
    weights = (
        np.random.default_rng(seed).standard_normal(size).astype(architecture.dtype)
    )
    layers = split_layers(architecture, weights)
    layers[-1][:] = 0

    def adjust(layer: np.ndarray, inputs: np.ndarray) -> None:
        outputs = layer @ inputs
        deviation = outputs.std(axis=1, keepdims=True)
        layer[:, 0] -= np.median(outputs, axis=1)
        layer /= np.where(deviation > 1e-6, deviation, np.sqrt(len(inputs)))

    architecture.bind(layers, len(sample))(sample, adjust=adjust)
    return weights


def probabilities(
    architecture: Architecture, weights: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """The class probabilities of each row, without dropout."""
    layers = split_layers(architecture, weights)
    step = architecture.rows_at_once
    scores = np.empty((len(rows), len(layers[-1])))
    forward = architecture.bind(layers, step)
    for i in range(0, len(rows), step):
        scores[i : i + step], _ = forward(rows[i : i + step])
    return np.exp(_log_softmax(scores))


def loss_and_gradient(
    architecture: Architecture,
    layers: Layers,
    rows: np.ndarray,
    targets: np.ndarray,
    random=None,
) -> tuple[float, np.ndarray]:
    """The summed cross-entropy against one-hot ``targets``, and its flat gradient."""
    loss, step = 0.0, architecture.rows_at_once
    forward, totals = architecture.bind(layers, step, learns=True), []
    for i in range(0, len(rows), step):
        scores, backward = forward(rows[i : i + step], random)
        logs = _log_softmax(scores)
        wanted = targets[i : i + step]
        loss -= np.vdot(logs, wanted)
        parts = backward(np.exp(logs) - wanted)
        totals = [
            np.add(total, part, out=total) for total, part in zip(totals, parts)
        ] or parts
    return float(loss), np.concatenate(totals, axis=None)


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    return scores - np.logaddexp.reduce(scores, axis=-1, keepdims=True)


class _Im2Col:
    """Shifted copies of some planes, with which a padded 3-by-3 convolution becomes a product.

    Planes have the shape (channels, images, side, side). They are split into *phases*, one per
    place in a block of side ``pool``. Four phases share 16 shifts instead of needing 36, and
    pooling them compares whole arrays instead of neighbours.
    """

    def __init__(self, kernel: np.ndarray, grid: tuple[int, int, int], pool: int):
        channels = kernel.shape[1] // 9
        positions = math.prod(grid)
        # The shift at which a phase begins follows a row of ones, for the bias.
        spans, end = {}, 0
        for shift in product(range(pool + 2), repeat=2):
            end += channels + (max(shift) < pool)
            spans[shift] = (end - channels, end)
        self.values = _aligned_rows(end, positions, kernel.dtype)
        self.width = _largest_divisor(positions, _TILE)
        self.strip = _largest_divisor(self.width, _STRIP)
        shifts = {shift: self.values[slice(*span)] for shift, span in spans.items()}
        self.phases, self.taps = [], []
        for top, left in product(range(pool), repeat=2):
            near = product(range(top, top + 3), range(left, left + 3))
            rows = [row for shift in near for row in range(*spans[shift])]
            self.values[rows[0] - 1] = 1
            self.taps.append(np.array([rows[0] - 1, *rows]))
            self.phases.append(shifts[top + 1, left + 1])
        self.windows = [
            self.strips(self.values[taps[0] : taps[-1] + 1]) for taps in self.taps
        ]
        self.copies = list(_shifting_copies(shifts, grid, pool))
        self.use(kernel)

    def use(self, kernel: np.ndarray) -> None:
        """Give each phase the kernel, with zeros for the rows of its window that it skips."""
        shapes = ((len(kernel), window.shape[2]) for window in self.windows)
        self.kernels = [np.zeros(shape, kernel.dtype) for shape in shapes]
        for spread, taps in zip(self.kernels, self.taps):
            spread[:, taps - taps[0]] = kernel

    def load(self, planes: np.ndarray) -> None:
        for phase, part in zip(
            self.phases, _phases(planes, math.isqrt(len(self.phases)))
        ):
            phase.reshape(part.shape)[:] = part
        self.shift()

    def shift(self) -> None:
        """Fill all other shifts from the ``phases``."""
        for target, source in self.copies:
            target[:] = source

    def tiles(self, rows: np.ndarray) -> np.ndarray:
        """A view of rows of positions, with the shape (tile, row, position)."""
        return rows.reshape(len(rows), -1, self.width).swapaxes(0, 1)

    def strips(self, rows: np.ndarray) -> np.ndarray:
        """The same with the shape (tile, strip, row, position)."""
        tiles = self.tiles(rows)
        return tiles.reshape(*tiles.shape[:2], -1, self.strip).swapaxes(1, 2)

    def convolve(self, tile: int | slice, sums: Iterable[np.ndarray]) -> None:
        """Write the sums of each phase into its ``strips``."""
        for kernel, window, out in zip(self.kernels, self.windows, sums):
            np.matmul(kernel, window[tile], out=out)


class _Convolution:
    """A convolution, max-pooling over blocks of side ``pool`` (1 or 2) and ReLU, tile by tile."""

    def __init__(self, kernel: np.ndarray, images: int, side: int, pool: int):
        self.kernel, self.pool = kernel, pool
        self.shape = (images, side, side)
        self.grid = (images, side // pool, side // pool)
        self.patches = _Im2Col(kernel, self.grid, pool)
        self.output = np.empty((len(kernel), math.prod(self.grid)), kernel.dtype)
        scratch = _aligned_rows(
            3 + pool**2, len(kernel) * self.patches.width, kernel.dtype
        )
        scratch = scratch.reshape(len(scratch), len(kernel), -1)
        self.zeros = scratch[0]
        self.lines = scratch[1:3]
        self.sums = scratch[3:]
        self.strips = [self.patches.strips(sums)[0] for sums in self.sums]
        self.choices = {}

    def adjust(self, planes: np.ndarray, adjust: Callable) -> None:
        """Let ``adjust`` change the kernel, given a column of inputs per position."""
        unpooled = _Im2Col(self.kernel, self.shape, 1)
        unpooled.load(planes)
        adjust(self.kernel, unpooled.values)
        self.patches.use(self.kernel)

    def forward(self, planes: np.ndarray, learns: bool) -> np.ndarray:
        self.patches.load(planes)
        upper, lower, (left, right) = self.sums[:2], self.sums[2:], self.lines
        for tile, output in enumerate(self.patches.tiles(self.output)):
            self.patches.convolve(tile, self.strips)
            if self.pool == 2:
                np.maximum(upper, lower, out=self.lines)
                if learns:
                    self.choices[tile] = left >= right, upper >= lower
                np.maximum(left, right, out=self.sums[0])
            np.maximum(self.sums[0], self.zeros, out=output)
        return self.output.reshape(-1, *self.grid)

    def backward(
        self, error: np.ndarray, to_input: bool
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """From the output's error, the kernel's gradient and, if wanted, the input's error."""
        errors = self.patches.tiles(error.reshape(self.output.shape))
        (bands, places), routed, stacked = self._bands, self.sums, 0
        for tile, output in enumerate(self.patches.tiles(self.output)):
            np.multiply(errors[tile], output > 0, out=routed[0])
            if self.pool == 2:
                is_left, is_upper = self.choices[tile]
                _route_pool_gradient(routed[0], is_left, *self.lines)
                _route_pool_gradient(self.lines, is_upper, routed[:2], routed[2:])
            stacked += np.concatenate(
                [band[tile] @ routed[phase].T for phase, band in bands]
            )
            if to_input:
                for target, phase in zip(self._mirrored.phases, routed):
                    self.patches.tiles(target)[tile] = phase
        return stacked[places].sum(axis=0).T, self._input_error() if to_input else None

    def _input_error(self) -> np.ndarray:
        patches = self._mirrored
        channels = self.kernel.shape[1] // 9
        patches.shift()
        # The gradient is done with the input, so its phases can hold their own errors.
        patches.convolve(slice(None), map(patches.strips, self.patches.phases))
        planes = np.empty((channels, *self.shape), self.kernel.dtype)
        for part, phase in zip(_phases(planes, self.pool), self.patches.phases):
            part[:] = phase.reshape(part.shape)
        return planes

    @cached_property
    def _mirrored(self) -> _Im2Col:
        weights = (
            self.kernel[:, 1:]
            .reshape(len(self.kernel), 9, -1)[:, ::-1]
            .transpose(2, 1, 0)
        )
        kernel = np.pad(weights.reshape(len(weights), -1), [(0, 0), (1, 0)])
        return _Im2Col(kernel, self.grid, self.pool)

    @cached_property
    def _bands(self) -> tuple[list[tuple[int, np.ndarray]], np.ndarray]:
        """Each phase's window as narrow bands, and where its taps lie once all are stacked."""
        bands, places, stacked = [], [], 0
        for phase, taps in enumerate(self.patches.taps):
            for part in np.array_split(taps, math.ceil(len(taps) / _BAND)):
                rows = self.patches.values[part[0] : part[-1] + 1]
                bands.append((phase, self.patches.tiles(rows)))
                places.append(stacked + part - part[0])
                stacked = places[-1][-1] + 1
        return bands, np.concatenate(places).reshape(self.pool**2, -1)


def _largest_divisor(number: int, limit: int) -> int:
    return next(each for each in range(min(number, limit), 0, -1) if number % each == 0)


def _phases(planes: np.ndarray, pool: int) -> list[np.ndarray]:
    return [
        planes[..., top::pool, left::pool]
        for top, left in product(range(pool), repeat=2)
    ]


def _route_pool_gradient(
    error: np.ndarray, is_first: np.ndarray, first: np.ndarray, second: np.ndarray
) -> None:
    np.multiply(error, is_first, out=first)
    np.subtract(error, first, out=second)


def _shifting_copies(
    shifts: dict, grid: tuple[int, int, int], pool: int
) -> Iterator[tuple]:
    """Pairs of target and source that move a phase by a line or column and pad it with zeros."""
    for (top, left), target in shifts.items():
        (down, line), (right, column) = divmod(top - 1, pool), divmod(left - 1, pool)
        source = shifts[line + 1, column + 1]
        step = down * grid[-1] + right
        if step > 0:
            yield target[:, :-step], source[:, step:]
        elif step < 0:
            yield target[:, -step:], source[:, :step]
        if down:
            yield target.reshape(-1, *grid)[..., -1 if down > 0 else 0, :], 0
        if right:
            yield target.reshape(-1, *grid)[..., -1 if right > 0 else 0], 0


def _aligned_rows(rows: int, length: int, dtype: np.dtype) -> np.ndarray:
    """Zeros that begin at a cache line, with a gap that keeps rows from evicting each other."""
    gap = _CACHE_LINE // dtype.itemsize
    memory = np.zeros(rows * (length + gap) + gap, dtype)
    start = -memory.ctypes.data % _CACHE_LINE // dtype.itemsize
    return memory[start : start - gap].reshape(rows, -1)[:, :length]
